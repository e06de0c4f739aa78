"""Reading, storing, updating and exporting tables."""
