"""Product analytics on PySpark for an app with a news feed and a messenger."""
