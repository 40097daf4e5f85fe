SELECT message_id, masked_email FROM {masked_signups}
