"""functions package of cinespark."""
