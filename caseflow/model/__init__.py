"""Text classifier of request types, trained and applied with Spark MLlib."""
