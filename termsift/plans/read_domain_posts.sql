-- Marked posts of the health topic.
SELECT tweetid, text, domain FROM marked_posts WHERE domain = 3
