"""Writers for the statistics table, the topic, landing tables and JDBC."""
