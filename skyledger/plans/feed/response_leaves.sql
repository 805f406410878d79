SELECT request_id, field_name, value FROM $response_leaves
