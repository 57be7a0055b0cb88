"""DataFrame operators: records to cells, cell shapes, layout and retention."""
