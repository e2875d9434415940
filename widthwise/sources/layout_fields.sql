SELECT * EXCLUDE (reaction_as_written) FROM sound_fields
