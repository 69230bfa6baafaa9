"""Shape of a chart export: column names, field positions and the header."""

# The 25 columns of a chart export record, in file order.
CHART_COLUMNS = (
    "track_id", "name", "artists", "daily_rank", "daily_movement", "weekly_movement",
    "country", "snapshot_date", "popularity", "is_explicit", "duration_ms", "album_name",
    "album_release_date", "danceability", "energy", "key", "loudness", "mode",
    "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
    "time_signature",
)

# The header line every export file starts with.
DEFAULT_HEADER = ",".join(CHART_COLUMNS)

# Short names of the five profiled measures, in report order.
MEASURES = ("duration", "energy", "loudness", "speechiness", "tempo")

# Record column holding each measure.
MEASURE_COLUMNS = {
    "duration": "duration_ms",
    "energy": "energy",
    "loudness": "loudness",
    "speechiness": "speechiness",
    "tempo": "tempo",
}

# Positions (from 0) of the key, the chart day and the measures in a raw record.
COUNTRY_FIELD = 6
DATE_FIELD = 7
MEASURE_FIELDS = {"duration": 10, "energy": 14, "loudness": 16, "speechiness": 18, "tempo": 23}

# A raw record must reach the tempo field, so it needs at least this many fields.
MIN_FIELDS = 24

# The word a header copy carries in the country column.
HEADER_KEY_WORD = "country"

# Titles used in the per-measure listing and the report sentence.
MEASURE_TITLES = {
    "duration": "Duration",
    "energy": "Energy",
    "loudness": "Loudness",
    "speechiness": "Speechiness",
    "tempo": "Tempo",
}
