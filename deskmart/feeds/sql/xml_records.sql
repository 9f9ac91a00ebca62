-- The records of the topic.
SELECT * FROM xml_values WHERE feed = 'stream_messages'
