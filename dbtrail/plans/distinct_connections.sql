-- Distinct connection profiles of one database.
SELECT DISTINCT server, database_name, nt_domain, nt_username, login_name, program_name, host_name, cmd, net_address, login_time
FROM connection_history WHERE lower(database_name) = 'orders'
