"""Jobs that build and maintain the lakehouse layers."""
