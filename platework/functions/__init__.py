"""Column expressions for paths, bounding boxes, JSON documents, images and status lines."""
