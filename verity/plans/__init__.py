"""Jobs over the article, request and feed tables, each a function of (spark, base_dir)."""
