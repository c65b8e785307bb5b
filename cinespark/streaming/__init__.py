"""streaming package of cinespark."""
