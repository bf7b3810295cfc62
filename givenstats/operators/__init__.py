"""Table operators: dictionary coding, reconciliation and integrity rules."""
