-- Every stored result document, unchanged after the CSV round trip.
SELECT _id, asin, reviewText, prediction, processingTime FROM result_docs
