SELECT source AS key, title AS value FROM collected
