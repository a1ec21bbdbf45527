"""Column expressions: keyword, visitor, client gate, decay, encodings, segmentation."""
