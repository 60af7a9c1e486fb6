"""Gold layer: daily user activity, notification impact and the underlying session reconstruction."""
