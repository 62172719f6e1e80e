SELECT row_id, target FROM stream_scoring
