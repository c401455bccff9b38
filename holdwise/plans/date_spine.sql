SELECT DISTINCT book_id, date FROM balance
