"""Study recipes and the jobs built on them."""
