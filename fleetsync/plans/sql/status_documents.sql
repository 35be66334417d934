SELECT * FROM status_docs
