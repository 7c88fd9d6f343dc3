"""DataFrame operators: joins, the star build, cube, mining and quality checks."""
