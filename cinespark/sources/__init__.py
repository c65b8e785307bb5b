"""sources package of cinespark."""
