"""Jobs: read the intake tables from a folder, compose the operators, write outputs."""
