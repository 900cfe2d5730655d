"""Small statistical models of the curated orders, fitted and applied by Spark."""
