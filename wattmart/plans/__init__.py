"""Jobs that build, load, repair and export the warehouse."""
