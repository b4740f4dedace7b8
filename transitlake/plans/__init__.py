"""Jobs that read and write the layer tables."""
