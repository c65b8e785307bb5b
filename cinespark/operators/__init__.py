"""operators package of cinespark."""
