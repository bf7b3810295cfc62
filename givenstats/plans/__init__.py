"""Jobs and reports built from the operators: the build, reports, maps and batch requests."""
