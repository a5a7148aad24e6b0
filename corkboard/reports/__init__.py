"""Reports on the pipeline and its data, each implemented as a DataFrame transformation."""
