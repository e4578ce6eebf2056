"""Building blocks for scalable query plans: checkpoints with size statistics, skew joins and global row numbering."""
