"""The daily pipeline: raw files (bronze), cleaned records (silver) and compensation (gold)."""
