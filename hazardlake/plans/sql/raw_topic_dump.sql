-- Every quake topic record as UTF-8 text.
SELECT "partition", "offset", decode(value) AS message FROM quake_messages
