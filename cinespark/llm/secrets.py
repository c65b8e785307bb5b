"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Everything runs as SQL functions and MLlib on DataFrames.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinespark.session import cut_lineage

# A name that secrets are assigned to, and the sign of assignment.
NAMED = r"(?i:passw(?:or)?d|pwd|passphrase|secret|token|key|credential)[A-Za-z0-9_\-]{0,12}[\"'`]?[ \t]{0,3}(?:=>|:=|=|:)[ \t]{0,3}"
# What is assigned to such a name, of any length and with any symbols: up to the closing quote, or else to white space.
QUOTED = "|".join(rf"(?<={q})(?<={NAMED}{q})[^{q}\r\n]+(?:(?<=\\){q}[^{q}\r\n]+)*(?={q})" for q in "\"'`")
UNQUOTED = rf"(?<=[=:>][ \t]{{0,3}})(?<={NAMED})(?![=>]\s|([\"'`])[^\r\n]*?\1)\S*[^\s,;]"
# Anywhere: a whole run of 16 or more key characters with a digit among them, and its padding.
KEY = r"(?<![A-Za-z0-9_+/\-])(?=[A-Za-z_+/\-]*[0-9])[A-Za-z0-9_+/\-]{16,}+={0,2}"
CANDIDATE = f"{QUOTED}|{UNQUOTED}|{KEY}"
LONG_CHARS = 16
CONTEXT_CHARS = 48
PLACEHOLDER = "[secret]"
SECRET_FROM = 0.5
EXAMPLES_PER_KIND = 150

# Words that fill placeholders and names rather than keys.
COMMON_WORDS = (
    "example|sample|dummy|test|your|here|change|replace|insert|token|secret|password|key|value|"
    "user|name|data|file|config|client|server|service|version|release|build|static|image|main"
)
SECRET_WORDS = r"(token|secret|passw(or)?d|pwd|api.?key|access.?key|auth|credential|bearer|private.?key)"
HARMLESS_WORDS = r"(commit|revision|sha-?\d*|md5|checksum|digest|hash|etag|uuid|isbn|order|invoice|card|account|phone)"
# Values that stand for a secret kept elsewhere: variables, calls, templates and type names.
CODE = (
    r"^[$<%{]|^[*x.]+$|^[a-z_.]+[(\\[]|^(self|this|os|process|env|config|args|request|settings)[.]|"
    r"^(none|null|nil|true|false|string|str|required|optional|undefined)$"
)

FEATURES = {
    "length": "length(value)",
    "digit_share": "length(regexp_replace(value, '[^0-9]', '')) / length(value)",
    "upper_share": "length(regexp_replace(value, '[^A-Z]', '')) / length(value)",
    "hex_only": r"int(value RLIKE '^([0-9a-f]+|[0-9A-F]+)$')",
    "letter_digit_steps": "regexp_count(value, '(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])') / length(value)",
    "case_steps": "regexp_count(value, '(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])') / length(value)",
    "separator_steps": r"regexp_count(value, '[_+/=\\-]') / length(value)",
    "distinct_share": "size(array_distinct(split(value, ''))) / least(length(value), 40)",
    "dictionary_share": f"1 - length(regexp_replace(lower(value), '{COMMON_WORDS}', '')) / length(value)",
    "symbol_share": r"length(regexp_replace(value, '[A-Za-z0-9_+/=\\-]', '')) / length(value)",
    "plain_word": "int(value RLIKE '^[a-z]+$')",
    "code": rf"int(lower(value) RLIKE '{CODE}')",
    "tight": r"""int(before RLIKE '=["\'`]?$')""",
    "in_path": r"int(before RLIKE '[/.\\\\]$' OR after RLIKE '^[/.\\\\][A-Za-z0-9]' OR before RLIKE '://[^ ]*$')",
    "assigned": r"""int(before RLIKE '[=:]>?[ \\t]*["\'`]?$')""",
    "quoted": r"""int(before RLIKE '["\'`]$')""",
    "secret_word": rf"int(lower(before) RLIKE '{SECRET_WORDS}[^ ]{{0,12}}[ =:]{{0,4}}[^A-Za-z0-9]{{0,3}}$')",
    "harmless_word": rf"int(lower(before) RLIKE '{HARMLESS_WORDS}[^ ]{{0,12}}[ =:#]{{0,4}}[^A-Za-z0-9]{{0,3}}$')",
}


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, start (characters before it), value, and the text around it.

    Whole texts are searched. Null and empty texts have none; extra columns are dropped.
    """
    text = F.col("text")
    found = docs.where(text.rlike(CANDIDATE)).select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split(text, CANDIDATE, -1).alias("gaps"),
    )
    starts = F.aggregate(
        F.arrays_zip(F.col("values").alias("v"), F.slice("gaps", F.lit(1), F.size("values")).alias("g")),
        F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts")),
        lambda done, x: F.struct(
            (done["end"] + F.length(x["g"]) + F.length(x["v"])).alias("end"),
            F.concat(done["starts"], F.array(done["end"] + F.length(x["g"]))).alias("starts"),
        ),
    )["starts"]
    found = found.withColumn("starts", starts)
    rows = found.select("doc_id", "gaps", "starts", F.posexplode("values").alias("i", "value"))
    return rows.select(
        "doc_id",
        F.get("starts", F.col("i")).cast("bigint").alias("start"),
        "value",
        F.right(F.get("gaps", F.col("i")), F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(F.get("gaps", F.col("i") + 1), F.lit(CONTEXT_CHARS)).alias("after"),
    )


def example_findings(spark: SparkSession, per_kind: int = EXAMPLES_PER_KIND) -> DataFrame:
    """Labelled findings to start from: (value, before, after, label), label 1 for secrets.

    They are made by rule: random values in the shapes of keys, and the lookalikes that
    scanners report most. Teams add the findings that they have triaged themselves.
    """
    rows = spark.range(per_kind).withColumn("hex", F.sha2(F.col("id").cast("string").cast("binary"), 256))
    mixed = F.regexp_replace(F.base64(F.unhex("hex")), "[+/=]", "7")
    digits = F.translate("hex", "abcdef", "358169")
    uuid = F.regexp_replace("hex", "^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5")
    letters = F.translate("hex", "0123456789", "ghjkmnpqrt")

    def one_of(values: list[str]) -> Column:
        return F.get(F.array(*map(F.lit, values)), (F.col("id") % len(values)).cast("int"))

    word = one_of(COMMON_WORDS.split("|"))
    ordinary = one_of("summer winter dragon london tiger coffee orange never always forgotten practice about with".split())
    symbol = one_of(["!", "#", "$", "@1", "?", "%&", "*"])
    memorable = F.concat(F.initcap(ordinary), F.left(digits, F.lit(4)), symbol)
    code = one_of(["None", "null", "true", "string", "os.environ[", "getpass()", "${DB_PASSWORD}", "<password>", "self.token", "********"])
    kinds: list[tuple[int, str, Column, str]] = [
        (1, 'token = "', F.left("hex", F.lit(40)), '"'),
        (1, "secret: ", F.left("hex", F.lit(32)), "\n"),
        (1, "export API_KEY=", F.left(mixed, F.lit(40)), " "),
        (1, "Authorization: Bearer ", mixed, "\n"),
        (1, "password='", F.left(mixed, F.lit(20)), "'"),
        (1, 'aws_access_key_id = "', F.upper(F.concat(F.lit("AKIA"), F.left("hex", F.lit(16)))), '"'),
        (1, "the client_secret ", F.left("hex", F.lit(64)), " "),
        (1, 'password = "', memorable, '"'),
        (1, "password: ", memorable, "\n"),
        (1, "DB_PASSWORD=", F.concat(F.left(letters, F.lit(5)), symbol, F.left("hex", F.lit(4))), "\n"),
        (1, "pwd='", F.concat(ordinary, F.left(digits, F.lit(2))), "'"),
        (1, 'password = "', F.left(letters, F.lit(8)), '"'),
        (1, 'secret_key = "', F.translate(mixed, "0123456789", "GhJkMnPqRt"), '"'),
        (1, 'passphrase: "', F.concat_ws(" ", ordinary, F.left(letters, F.lit(6)), F.lit("staple")), '"'),
        (0, "password: ", ordinary, " "),
        (0, "the key: ", ordinary, " "),
        (0, "the secret: ", ordinary, " "),
        (0, "password = ", code, "\n"),
        (0, 'token: "', code, '"'),
        (0, "password=", word, ", "),
        (0, 'key="', word, '"'),
        (0, "in commit ", F.left("hex", F.lit(40)), " "),
        (0, "sha256:", F.col("hex"), "\n"),
        (0, "md5 checksum = ", F.left("hex", F.lit(32)), " "),
        (0, "paid with card ", F.left(digits, F.lit(16)), " "),
        (0, "he wrote ", F.left(digits, F.lit(16)), " and"),
        (0, "token count ", F.left(digits, F.lit(18)), " "),
        (0, "request id=", uuid, " "),
        (0, "https://host/static/", F.left("hex", F.lit(20)), ".js"),
        (0, "/usr/share/", F.concat(word, F.lit("-release-"), F.left(digits, F.lit(8))), "/lib"),
        (0, 'token = "', F.concat(F.lit("your-"), word, F.lit("-token-here-1")), '"'),
        (0, "password: ", F.concat(F.lit("example_password_"), F.left(digits, F.lit(3))), " "),
        (0, 'api_key="', F.concat(F.repeat(F.lit("x"), 16 + F.col("id").cast("int") % 9), F.lit("1")), '"'),
        (0, "see ", F.concat(word, F.lit("_service_client_"), F.left(digits, F.lit(2))), "("),
    ]
    found = F.array(
        *[
            F.struct(
                value.alias("value"), F.lit(before).alias("before"), F.lit(after).alias("after"), F.lit(label).alias("label")
            )
            for label, before, value, after in kinds
        ]
    )
    plain = rows.select(F.inline(found))
    shouted = F.when(F.hash("value") % 4 == 0, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    both = plain.select("*", F.explode(shouted).alias("shouted"))
    return both.select(
        *[F.when(F.col("shouted"), F.upper(c)).otherwise(F.col(c)).alias(c) for c in ("value", "before")], "after", "label"
    )


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows of (value, before, after)."""
    return findings.select("*", *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()])


def fit_secrets(findings: DataFrame) -> PipelineModel:
    """Train the forest on labelled findings: (value, before, after, label).

    The few findings and their features are written down first: the forest reads them in many
    jobs, and each would plan and compute all expressions behind them again.
    """
    forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=7, featureSubsetStrategy="onethird")
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    rows = with_features(cut_lineage(findings)).select(*FEATURES, "label").coalesce(1)
    return Pipeline(stages=stages).fit(cut_lineage(rows))


def find_secrets(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Every candidate with ``score``, the probability (0 to 1) that it is a secret, and ``secret``.

    One row per place in a text: doc_id, start, value, score, secret.
    """
    scored = model.transform(with_features(find_candidates(docs)))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select("doc_id", "start", "value", score.alias("score"), (score >= SECRET_FROM).alias("secret"))


def redact_secrets(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """The documents with every secret in their texts replaced by a placeholder.

    All rows and columns stay; texts without secrets, null ones included, stay as they are.
    A short secret is replaced where it stands as a whole, not inside other words.
    """
    secrets = find_secrets(docs, model).where("secret").groupBy("doc_id").agg(F.collect_set("value").alias("_secrets"))
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))

    def hide(text: Column, value: Column) -> Column:
        exactly = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        whole = F.concat(F.lit("(?<![A-Za-z0-9])"), exactly, F.lit("(?![A-Za-z0-9])"))
        short = F.regexp_replace(text, whole, F.lit(PLACEHOLDER))
        return F.when(F.length(value) < LONG_CHARS, short).otherwise(F.replace(text, value, F.lit(PLACEHOLDER)))

    clean = F.aggregate(longest_first, F.col("text"), hide)
    joined = docs.join(secrets, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)
