"""Jobs started by a scheduler: extract, build, test, and a pipeline that runs all three in sequence."""
