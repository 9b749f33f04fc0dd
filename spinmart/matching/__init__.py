"""Entity resolution for plays, songs and artists, beyond the fact table's exact title match."""
