"""DataFrame-to-DataFrame operators of the category-intent jobs."""
