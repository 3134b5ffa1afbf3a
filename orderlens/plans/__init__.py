"""Table builders and reports over the order fact."""
