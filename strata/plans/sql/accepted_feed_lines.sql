SELECT * FROM feed_accepted
