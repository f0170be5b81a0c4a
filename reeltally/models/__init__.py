"""MLlib models for user preferences, score prediction, segmentation, genre classification and topics."""
