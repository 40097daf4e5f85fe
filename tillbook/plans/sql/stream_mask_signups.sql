SELECT DISTINCT message_id, received_at, masked_email, masked_phone FROM {masked_signups}
