"""Drug-price tables, reports and checks on Apache Spark."""
