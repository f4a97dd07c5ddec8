"""Complete jobs over one data folder, each returning a DataFrame."""
