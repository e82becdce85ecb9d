"""Models that are trained on stored points and persisted for later scoring."""
