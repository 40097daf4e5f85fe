SELECT message_id, masked_phone FROM {masked_signups}
