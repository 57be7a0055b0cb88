"""widecell: bulk-load delimited files into a sparse, versioned wide-column table on Spark, and read it back."""
