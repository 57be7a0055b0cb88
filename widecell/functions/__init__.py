"""Column-level building blocks: cell fields, placement and path templates."""
