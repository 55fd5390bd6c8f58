SELECT * FROM report_documents
