"""DataFrame-to-DataFrame operators: integrity checks, change processing, order intake,
category trees, reports and mining."""
