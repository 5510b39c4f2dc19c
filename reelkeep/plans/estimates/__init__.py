"""Quick estimates from mergeable sketches, which read every row but shuffle almost nothing."""
