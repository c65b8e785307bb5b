"""plans package of cinespark."""
