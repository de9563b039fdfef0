"""Daily balances, reconstructed from feed snapshots or forward-filled from balance files."""
