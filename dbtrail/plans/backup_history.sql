-- Backups with their devices, one row per device.
SELECT b.backup_set_id, m.family_sequence_number, b.server, b.database_name, b.type, m.device, b.start_time, b.finish_time
FROM backups b JOIN (SELECT DISTINCT * FROM media) m ON m.server = b.server AND m.media_set_id = b.media_set_id
