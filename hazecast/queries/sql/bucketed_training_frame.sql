-- uses: training_frame
SELECT * FROM training_frame
