SELECT record_id, customer_id, email, full_name, domains
FROM customer_rows
WHERE domains IN ('postbox.example', 'quillmail.example', 'inkwire.example')
