"""DataFrame transformations. Each documents what limits the number of rows a single task must hold."""
