"""Sources: landed tables, the topic (file or Kafka) and the live profile API."""
