SELECT archive_id, wave, timeframe, title FROM wave_metadata
