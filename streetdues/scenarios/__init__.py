"""What-if analysis: the cost impact of each payment rule and compensation under alternative policies."""
