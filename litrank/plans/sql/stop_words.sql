-- English function words that are neither indexed nor searched.
SELECT unnest(string_split('a and are as at be by for from in is it of on that the this to was with', ' ')) AS term
