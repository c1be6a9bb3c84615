"""Models trained on the tables: part-of-speech tagging, sentiment, gender by name, and topics."""
