"""Models fitted to a snapshot: file risk, host clusters, server capacity and new rules."""
