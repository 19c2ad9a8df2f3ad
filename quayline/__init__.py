"""Commercial and fulfilment analytics for retail order lines, on Apache Spark."""
