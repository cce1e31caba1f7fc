"""Reading, conforming, extracting and saving site tables and code tables."""
