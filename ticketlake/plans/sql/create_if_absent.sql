SELECT * FROM bronze_tickets
