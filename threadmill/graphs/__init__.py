"""Graph analysis of issue cross-references and participant interactions."""
